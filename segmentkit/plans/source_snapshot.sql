SELECT * FROM retention_base
