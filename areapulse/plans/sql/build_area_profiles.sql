SELECT * FROM {{profiles}}
