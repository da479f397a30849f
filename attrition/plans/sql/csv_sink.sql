-- The clean table read back from CSV equals the clean table.
{{clean_customer_snapshot}}
