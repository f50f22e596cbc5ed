-- Staged observations the economics load accepts, typed.
with typed as (
    select id, series_id, series_date as series_date_text, series_value as series_value_text, series_name, created_at,
        case when regexp_full_match(series_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             then cast(try_strptime(series_date, '%Y-%m-%d') as date) end as series_date,
        case when regexp_full_match(series_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             then try_cast(series_value as decimal(15,4)) end as value
    from raw_econ_data
),
validated as (
    select *,
        case
            when series_date_text <> '' and series_date is null then 'series_date'
            when series_value_text is not null and value is null then 'series_value'
        end as reason
    from typed
),
clean as (
    select id, series_id, series_date,
        cast(year(series_date) * 10000 + month(series_date) * 100 + day(series_date) as integer) as date_key,
        value, series_name, created_at
    from validated
    where reason is null and value is not null and series_date between date '2020-01-01' and date '2030-12-31'
)
select id, series_id, series_date, date_key, value, series_name, created_at from clean
