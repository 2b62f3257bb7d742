SELECT * FROM incoming_sales_facts
