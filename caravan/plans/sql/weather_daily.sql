-- Daily weather per local date and city over the staged hourly table; means are exact
-- decimals rounded half away from zero.
select cast(observed_at as date) as obs_date, city,
       round(min(temperature_c), 1) + 0.0 as min_temperature_c,
       round(max(temperature_c), 1) + 0.0 as max_temperature_c,
       cast(round(avg(cast(temperature_c as decimal(24, 6))), 1) as double) + 0.0 as avg_temperature_c,
       cast(round(avg(cast(humidity_pct as decimal(24, 6))), 1) as double) + 0.0 as avg_humidity_pct,
       round(max(wind_speed_kmh), 1) + 0.0 as max_wind_speed_kmh,
       cast(count(*) as bigint) as hours_reported
from stg_weather
group by 1, 2
