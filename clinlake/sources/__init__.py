"""Sources and sinks: table folders, FHIR bundle files, staged CSV, exports."""
