"""Reusable column expressions that are evaluated in the JVM."""
