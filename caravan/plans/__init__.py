"""The jobs. Each module has pure builders (DataFrames in, DataFrame out) and job functions
that read a root folder of landed feeds, write their tables and return DataFrames."""
