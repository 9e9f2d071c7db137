-- The rank of the column status, as an expression.
coalesce(list_position(['initiated', 'authorized', 'in_transit', 'failed', 'completed'], status), 0)
