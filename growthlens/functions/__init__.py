"""Column-level helpers: exact rounding, label cleaning and UTC calendar maths."""
