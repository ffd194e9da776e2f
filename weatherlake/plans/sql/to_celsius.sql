-- The four kelvin temperatures in °C, rounded half away from zero to 2 places.
SELECT _id,
    round(temp::DECIMAL(18,6) - 273.15, 2)::DOUBLE AS temp_C,
    round(max_temp::DECIMAL(18,6) - 273.15, 2)::DOUBLE AS max_temp_C,
    round(min_temp::DECIMAL(18,6) - 273.15, 2)::DOUBLE AS min_temp_C,
    round(feels_like::DECIMAL(18,6) - 273.15, 2)::DOUBLE AS feels_like_C
FROM stored_docs
