-- Once all reports have arrived, the live table equals the batch one.
{{etl_fact_table}}
