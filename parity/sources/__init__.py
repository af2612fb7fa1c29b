"""Sources and sinks: lake and JDBC readers, snapshot staging, evidence bundles, the registry
and versioned output folders."""
