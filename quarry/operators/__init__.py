"""Generic table operators: plain ``DataFrame -> DataFrame`` functions over column names."""
