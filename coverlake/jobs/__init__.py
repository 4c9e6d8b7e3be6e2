"""Jobs that write data: lakehouse refreshes, ad-hoc SQL and CSV exports."""
