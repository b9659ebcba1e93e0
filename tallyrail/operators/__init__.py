"""Generic DataFrame operators, independent of the payments domain and designed to handle heavy key skew."""
