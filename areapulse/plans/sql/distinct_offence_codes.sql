SELECT DISTINCT iucr FROM {{current}}
