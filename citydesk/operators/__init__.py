"""Generic DataFrame operators, independent of the service request domain."""
