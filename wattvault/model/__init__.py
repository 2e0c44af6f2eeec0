"""The plant's data model: table schemas, subsystems, units and loads."""
