SELECT CAST(ct_id AS INTEGER) AS ct_id, ct_name FROM offence_types
