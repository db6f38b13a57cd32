-- Staged hourly weather: readings with a temperature, one per (city, observed_at), the newest
-- landing winning, ties to the greatest temperature, humidity and wind (nulls lowest).
select observed_at, city, temperature_c, humidity_pct, wind_speed_kmh
from (
    select *, row_number() over (
        partition by city, observed_at
        order by fetched_at desc, temperature_c desc nulls last, humidity_pct desc nulls last,
                 wind_speed_kmh desc nulls last, provider) as rn
    from weather_obs
    where temperature_c is not null
)
where rn = 1
