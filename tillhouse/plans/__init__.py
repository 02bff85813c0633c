"""Jobs that build, update and publish the warehouse."""
