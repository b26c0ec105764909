"""Jobs: each builds one result from the tables of a data folder as a Spark plan."""
