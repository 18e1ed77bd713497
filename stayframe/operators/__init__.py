"""DataFrame -> DataFrame operators. Each takes column names or preset
constants as arguments and returns a lazy DataFrame."""
