SELECT as_of_date, client_id, security_id, quantity, maturity_date, posted_at FROM position_history
