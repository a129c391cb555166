"""DataFrame operators: rules, matching, alarms, windows, count windows and timers."""
