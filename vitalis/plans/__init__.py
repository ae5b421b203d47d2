"""Jobs: compositions of sources, operators and sinks that read a data folder of landed
tables and return one result DataFrame."""
