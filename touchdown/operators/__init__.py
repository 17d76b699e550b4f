"""Generic DataFrame operators, parameterised by key and time columns."""
