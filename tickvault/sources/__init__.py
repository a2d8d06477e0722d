"""Sources and sinks: raw envelope tables, the extract side (request plan,
fetching, landing) and the calendar seed."""
