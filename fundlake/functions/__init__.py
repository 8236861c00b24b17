"""Column expressions for parsing numbers and dates, formatting fund symbols and calculating prices."""
