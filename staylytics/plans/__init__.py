"""Jobs that compose operators over named tables and publish the results to a warehouse."""
