-- Change of each observation against the same date one year earlier, 4 places, half away from zero.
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
),
indicators as (
    select series_id, cast(row_number() over (order by series_id) as integer) as indicator_key
    from (select distinct series_id from raw_econ_data)
),
fact as (
    select c.series_id, i.indicator_key, c.date_key, c.series_date as full_date, c.value
    from (select *, row_number() over (partition by series_id, series_date order by created_at, id) as rn from clean) c
    join indicators i using (series_id)
    where rn = 1
),
pairs as (
    select n.series_id, n.date_key, n.value, b.date_key as year_before_key, b.value as year_before_value,
        cast(round((n.value - b.value) * 10000) as hugeint) as a, cast(round(b.value * 10000) as hugeint) as bb
    from fact n join fact b on n.series_id = b.series_id and n.date_key = b.date_key + 10000
),
units as (
    select *, case when bb = 0 then null
                   else sign(a) * sign(bb) * ((2 * abs(a) * 100 * 10000 + abs(bb)) // (2 * abs(bb))) end as u
    from pairs
)
select series_id, date_key, value, year_before_key, year_before_value,
    case when u is null or abs(u) >= 100000000 then null
         else cast(cast(u as decimal(38,0)) * 0.0001 as decimal(8,4)) end as change_percent
from units
