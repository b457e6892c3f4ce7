SELECT code AS iata_code, name AS airport, city, state, country, lat AS latitude, lon AS longitude, patched FROM ports
