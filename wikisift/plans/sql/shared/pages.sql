SELECT * FROM {{records}} WHERE well_formed
