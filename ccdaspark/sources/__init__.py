"""Sources and sinks: the landing table of documents, the drug spreadsheet and section titles."""
