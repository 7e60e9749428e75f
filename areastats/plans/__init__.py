"""Dataset pipelines: income atlas, population census, price indices and the city
register, each composed from the operators and functions."""
