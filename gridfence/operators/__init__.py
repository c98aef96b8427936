"""Table operators: DataFrame transformations shared by jobs and analyses."""
