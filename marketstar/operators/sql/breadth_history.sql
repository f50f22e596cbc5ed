-- Breadth for every session D as if D were the latest: bar-to-bar moves on D, others unchanged.
with typed as (
    select
        id, symbol, trade_date as trade_date_text, created_at,
        open_price as open_text, high_price as high_text, low_price as low_text,
        close_price as close_text, volume as volume_text,
        case when regexp_full_match(trade_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             then cast(try_strptime(trade_date, '%Y-%m-%d') as date) end as trade_date,
        case when regexp_full_match(open_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             then try_cast(open_price as decimal(10,2)) end as open_price,
        case when regexp_full_match(high_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             then try_cast(high_price as decimal(10,2)) end as high_price,
        case when regexp_full_match(low_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             then try_cast(low_price as decimal(10,2)) end as low_price,
        case when regexp_full_match(close_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             then try_cast(close_price as decimal(10,2)) end as close_price,
        case when regexp_full_match(volume, '[+-]?[0-9]+')
             then try_cast(volume as bigint) end as volume
    from raw_stock_prices
),
validated as (
    select *,
        case
            when trade_date_text <> '' and trade_date is null then 'trade_date'
            when open_text is not null and open_price is null then 'open_price'
            when high_text is not null and high_price is null then 'high_price'
            when low_text is not null and low_price is null then 'low_price'
            when close_text is not null and close_price is null then 'close_price'
            when volume_text is not null and volume is null then 'volume'
        end as reason
    from typed
),
clean as (
    select id, symbol, trade_date,
        cast(year(trade_date) * 10000 + month(trade_date) * 100 + day(trade_date) as integer) as date_key,
        open_price, high_price, low_price, close_price, volume, created_at
    from validated
    where reason is null and trade_date between date '2020-01-01' and date '2030-12-31'
      and close_price is not null and close_price > 0
),
securities as (
    select symbol, cast(row_number() over (order by symbol) as integer) as security_key
    from (select distinct symbol from raw_stock_prices)
),
fact as (
    select c.symbol, s.security_key, c.trade_date as full_date, c.date_key, c.close_price,
           c.open_price, c.high_price, c.low_price, c.volume
    from (select *, row_number() over (partition by symbol, trade_date order by created_at, id) as rn from clean) c
    join securities s using (symbol)
    where rn = 1
),
lagged as (
    select symbol, full_date, close_price, lag(close_price) over (partition by symbol order by full_date) as prev
    from fact
),
moves as (
    select *, cast(round((close_price - prev) * 100) as hugeint) as a, cast(round(prev * 100) as hugeint) as b
    from lagged where prev is not null
),
scaled as (
    select full_date, a, sign(a) * sign(b) * ((2 * abs(a) * 100 * 1000000000000 + abs(b)) // (2 * abs(b))) as u
    from moves
),
per_day as (
    select full_date,
           count(*) filter (where a > 0) as gainers, count(*) filter (where a < 0) as losers,
           sum(u) filter (where a > 0) as gain_sum, sum(u) filter (where a < 0) as loss_sum
    from scaled group by full_date
),
halves as (
    select *,
        gain_sum // (gainers * 10000000000) as gq, gain_sum % (gainers * 10000000000) as gr,
        (-loss_sum) // (losers * 10000000000) as lq, (-loss_sum) % (losers * 10000000000) as lr
    from per_day
),
sessions as (select distinct full_date from fact),
totals as (
    select s.full_date,
           (select count(*) from (select symbol, min(full_date) as f from fact group by symbol) where f < s.full_date)
               as total_securities
    from sessions s
)
select t.full_date as session_date, t.total_securities,
    coalesce(h.gainers, 0) as gainers, coalesce(h.losers, 0) as losers,
    t.total_securities - coalesce(h.gainers, 0) - coalesce(h.losers, 0) as unchanged,
    coalesce(cast(cast(gq + case when 2 * gr > gainers * 10000000000
                                   or (2 * gr = gainers * 10000000000 and gq % 2 = 1) then 1 else 0 end
                      as decimal(38,0)) * 0.01 as decimal(16,2)), 0) as avg_gain,
    coalesce(-cast(cast(lq + case when 2 * lr > losers * 10000000000
                                    or (2 * lr = losers * 10000000000 and lq % 2 = 1) then 1 else 0 end
                       as decimal(38,0)) * 0.01 as decimal(16,2)), 0) as avg_loss
from totals t left join halves h using (full_date)
