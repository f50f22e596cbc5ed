-- Indicator dimension of a first load: keys in binary order of series id, earliest staged title.
with firsts as (
    select series_id, series_name
    from (select *, row_number() over (partition by series_id order by created_at, id) as rn from raw_econ_data)
    where rn = 1
)
select cast(row_number() over (order by series_id) as integer) as indicator_key, series_id,
    series_name as indicator_name, series_name as description,
    case series_id when 'GDP' then 'Billions of Dollars' when 'UNRATE' then 'Percent'
        when 'CPIAUCSL' then 'Index 1982-1984=100' when 'FEDFUNDS' then 'Percent' else 'Units' end as units,
    case series_id when 'GDP' then 'Quarterly' else 'Monthly' end as frequency
from firsts
