"""Converters map a DataFrame of distinct coordinate pairs to positions.

A converter is any callable from DataFrame to DataFrame. It receives rows with non-null `easting`
and `northing`, and returns each row exactly once with three columns added: `latitude`,
`longitude` and `error`, which is null on success. It may also add `attempts`, the number of
requests made for the pair, and `cached`, which flags a cache hit.
"""
