"""Small hand-built inputs for the semantic tests.

All readings, towns and countries below are made up for the tests.
"""

from __future__ import annotations

from weatherlake.schemas import CITY_SCHEMA, COUNTRY_SCHEMA, STORED_DOC_SCHEMA

TOWNS = [
    (101, "Lundby", "GB", 51.5, -0.25),
    (104, "Berwald", "DE", 52.5, 13.5),
    (105, "Parvel", "FR", 48.75, 2.25),
    (107, "Barquena", "ES", 41.5, 2.25),
    (102, "Arnholt", "NL", 52.25, 5.0),
    (106, "Kresno", "PL", 50.0, 20.0),
    (103, "Vinrade", "AT", 48.25, 16.25),
]

COUNTRIES = [
    ("GB", "Eldmark"),
    ("DE", "Gorland"),
    ("FR", "Fersia"),
    ("ES", "Sarvia"),
    ("NL", "Nederia"),
    ("PL", "Polmark"),
    ("AT", "Alvania"),
]

# Six made-up readings: (n, created_at, city_id, country, temp, humidity).
GOLDEN = [
    (1, "2022-01-11 10:05:00", 104, "DE", 273.15, 80),
    (2, "2022-01-11 10:12:00", 104, "DE", 275.15, 81),
    (3, "2022-01-11 23:59:59", 105, "FR", 280.00, 70),
    (4, "2022-01-12 09:30:00", 101, "GB", 233.15, 100),
    (5, "2022-01-12 10:00:00", 104, "DE", 280.15, 90),
    (6, "2022-01-12 10:20:00", 999, "XX", 300.00, 50),
]


def golden_docs(spark):
    rows = []
    for n, created, city_id, country, temp, humidity in GOLDEN:
        oid = f'{{"$oid": "{n:024d}"}}'
        lat, lon = next(((t[3], t[4]) for t in TOWNS if t[0] == city_id), (0.0, 0.0))
        rows.append(
            (oid, created, city_id, None, lat, lon, country, temp, temp + 1, temp - 1, temp - 2, humidity)
        )
    return spark.createDataFrame(rows, STORED_DOC_SCHEMA)


def towns(spark):
    return spark.createDataFrame(TOWNS, CITY_SCHEMA)


def countries(spark):
    return spark.createDataFrame(COUNTRIES, COUNTRY_SCHEMA)
