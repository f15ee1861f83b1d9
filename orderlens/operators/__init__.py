"""DataFrame operators. They take and return DataFrames, are independent of storage paths, and separate fit from transform."""
