"""Reports on trip demand, zone-to-zone flows and venues."""
