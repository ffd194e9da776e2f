-- The four kelvin temperatures in °F, rounded half away from zero to 2 places.
SELECT _id,
    round((temp::DECIMAL(18,6) - 273.15) * 1.8 + 32, 2)::DOUBLE AS temp_F,
    round((max_temp::DECIMAL(18,6) - 273.15) * 1.8 + 32, 2)::DOUBLE AS max_temp_F,
    round((min_temp::DECIMAL(18,6) - 273.15) * 1.8 + 32, 2)::DOUBLE AS min_temp_F,
    round((feels_like::DECIMAL(18,6) - 273.15) * 1.8 + 32, 2)::DOUBLE AS feels_like_F
FROM stored_docs
