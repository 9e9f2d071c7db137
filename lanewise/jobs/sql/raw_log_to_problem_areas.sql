WITH processed_transactions AS ({{etl_fact_table}})
FROM ({{top_problem_areas}})
