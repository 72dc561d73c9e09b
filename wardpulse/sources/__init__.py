"""Sources and sinks: schemas, stored tables, the CSV feed and output folders."""
