"""Statistical models. Spark does every pass over the data; only fitted parameters are collected."""
