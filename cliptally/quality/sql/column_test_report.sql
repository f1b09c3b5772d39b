-- uses: column_tests, column_test_failures
select
    model_name, column_name, kind,
    if(kind = 'unique', count(row_count), ifnull(sum(row_count)::bigint, 0)) as failures, failures = 0 as passed
from column_tests left join column_test_failures using (model_name, column_name, kind)
group by model_name, column_name, kind
