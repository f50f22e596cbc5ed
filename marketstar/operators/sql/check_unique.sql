-- Keys a strict first load would insert twice, and ids repeated within a staging table.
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
price_keys as (
    select symbol || '|' || strftime(trade_date, '%Y-%m-%d') as key_text, count(*) as candidates
    from (select distinct symbol, trade_date, open_price, high_price, low_price, close_price, volume from clean)
    group by 1 having count(*) >= 2
),
otyped as (
    select series_id, series_date as d_text, series_value as v_text,
        case when regexp_full_match(series_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             then cast(try_strptime(series_date, '%Y-%m-%d') as date) end as d,
        case when regexp_full_match(series_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             then try_cast(series_value as decimal(15,4)) end as v
    from raw_econ_data
),
oclean as (
    select * from otyped
    where not (d_text <> '' and d is null) and not (v_text is not null and v is null)
      and v is not null and d between date '2020-01-01' and date '2030-12-31'
),
econ_keys as (
    select series_id || '|' || strftime(d, '%Y-%m-%d') as key_text, count(*) as candidates
    from (select distinct series_id, d, v from oclean) group by 1 having count(*) >= 2
),
name_keys as (
    select series_id as key_text, count(*) as candidates
    from (select distinct series_id, series_name from raw_econ_data) group by 1 having count(*) >= 2
)
select 'fact_prices' as table_name, key_text, candidates from price_keys
union all select 'fact_economics', key_text, candidates from econ_keys
union all select 'dim_economic_indicator', key_text, candidates from name_keys
union all select 'raw_stock_prices', cast(id as varchar), count(*) from raw_stock_prices group by id having count(*) > 1
union all select 'raw_news_articles', cast(id as varchar), count(*) from raw_news_articles group by id having count(*) > 1
union all select 'raw_econ_data', cast(id as varchar), count(*) from raw_econ_data group by id having count(*) > 1
