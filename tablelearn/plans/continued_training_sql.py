"""DuckDB reference query for the expected output of `continued_training.network_save_overwrite`."""

NETWORK_SAVE_OVERWRITE = """
    SELECT model_name AS folder, layer, unit, activation, bias, weights
    FROM net_weights WHERE model_name <> 'digit_deep'
    UNION ALL
    SELECT 'digit_deep', layer, unit, activation, bias, weights
    FROM net_weights WHERE model_name = 'digit_small'
"""
