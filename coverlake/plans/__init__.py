"""The data model as DataFrame plans: silver entities, the gold star schema and shared measures."""
