WITH hourly AS MATERIALIZED $resample_hourly FROM $dyads_of
