"""Generic DataFrame operators that take column names as parameters and are independent of the accident schema."""
