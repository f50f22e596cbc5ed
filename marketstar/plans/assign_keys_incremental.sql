-- Security keys over two loads split at 2024-01-19: first-run symbols numbered in binary order,
-- symbols first staged later numbered after them in the same order.
with firsts as (
    select symbol, min(created_at) as first_seen from raw_stock_prices group by symbol
),
runs as (
    select symbol, case when first_seen < timestamp '2024-01-19 00:00:00' then 1 else 2 end as first_run
    from firsts
)
select symbol,
    cast(case when first_run = 1 then row_number() over (partition by first_run order by symbol)
              else (select count(*) from runs where first_run = 1)
                   + row_number() over (partition by first_run order by symbol) end as integer) as security_key,
    first_run
from runs
