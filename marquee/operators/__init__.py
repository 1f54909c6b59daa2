"""DataFrame -> DataFrame operators.  Inputs are DataFrames, parameters are plain
values; nothing here reads paths or collects data to the driver."""
