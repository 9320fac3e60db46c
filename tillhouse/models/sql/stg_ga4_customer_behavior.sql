SELECT * FROM load_customer_behavior
