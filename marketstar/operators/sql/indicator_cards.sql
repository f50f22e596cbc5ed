-- Display rows of the indicator panel: formatted date, value, direction and rounded change.
select indicator_name, strftime(full_date, '%b %d, %Y') as display_date,
    cast(value as varchar) as value_text,
    case when change_percent > 0 then 'up' when change_percent < 0 then 'down' end as direction,
    case when change_percent is null or change_percent = 0 then null
         else cast(cast(round_even(change_percent, 2) as decimal(10,2)) as varchar) || '%' end as change_text
from (
    select * from (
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
    lagged as (
        select *, lag(value) over (partition by series_id order by full_date) as previous from fact
    ),
    ints as (
        select *, cast(round((value - previous) * 10000) as hugeint) as a, cast(round(previous * 10000) as hugeint) as b
        from lagged
    ),
    units as (
        select *, case when previous is null or previous = 0 then 0
                       else sign(a) * sign(b) * ((2 * abs(a) * 100 * 10000 + abs(b)) // (2 * abs(b))) end as u
        from ints
    ),
    named as (
        select series_id, series_name as indicator_name
        from (select *, row_number() over (partition by series_id order by created_at, id) as rn from raw_econ_data)
        where rn = 1
    )
    select n.indicator_name, u.value,
        case when abs(u.u) >= 100000000 then null else cast(cast(u.u as decimal(38,0)) * 0.0001 as decimal(8,4)) end
            as change_percent,
        u.full_date
    from units u join named n using (series_id)
    where u.full_date >= date '2023-11-07'
    ) order by full_date desc, indicator_name asc nulls last, value asc nulls last, change_percent asc nulls last
    limit 8
)
