-- Market summary: per (trade_date, sector) over rows whose previous staged close is > 0.
with changes as (
    select *, (close_price - prev_close) / prev_close * 100 as change_pct
    from (select *, lag(close_price) over (partition by ticker order by trade_date) as prev_close
          from stg_prices)
    where prev_close > 0
)
select trade_date, sector,
       cast(count(*) as bigint) as tickers,
       cast(sum(volume) as bigint) as total_volume,
       round(avg(change_pct), 2) + 0.0 as avg_change_pct,
       arg_min(company, struct_pack(a := -change_pct, b := company)) as top_gainer,
       round(max(change_pct), 2) + 0.0 as top_gainer_change_pct,
       arg_min(company, struct_pack(a := change_pct, b := company)) as top_loser,
       round(min(change_pct), 2) + 0.0 as top_loser_change_pct
from changes
group by trade_date, sector
