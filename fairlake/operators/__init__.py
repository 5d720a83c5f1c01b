"""DataFrame operators that take column names and values and do not depend on the census schema."""
