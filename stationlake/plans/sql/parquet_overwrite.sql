SELECT sid, von, bis, height, lat, lon, wsname, state FROM station_catalog
