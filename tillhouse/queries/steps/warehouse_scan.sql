SELECT * FROM incoming_product_facts
