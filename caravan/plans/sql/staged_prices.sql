-- Staged daily prices: catalog tickers, closes present, one bar per (trade_date, ticker)
-- with the highest volume (then close, open, high, low, latest landing); prices as landed,
-- volume as a whole number.
with bars as (
    select b.date, b.trade_date, b.ticker, t.company, t.sector, b.open, b.high, b.low,
           b.close, b.volume, b.fetched_at
    from price_bars b join tickers t on b.ticker = t.ticker
    where b.close is not null and not isnan(b.close)
),
ranked as (
    select *, row_number() over (
        partition by trade_date, ticker
        order by case when isnan(volume) then null else volume end desc nulls last,
                 case when isnan(close) then null else close end desc nulls last,
                 case when isnan(open) then null else open end desc nulls last,
                 case when isnan(high) then null else high end desc nulls last,
                 case when isnan(low) then null else low end desc nulls last,
                 fetched_at desc nulls last) as rn
    from bars
)
select trade_date, ticker, company, sector,
       open as open_price, high as high_price, low as low_price, close as close_price,
       cast(case when isnan(volume) then null else round_even(volume, 0) end as bigint) as volume
from ranked where rn = 1
