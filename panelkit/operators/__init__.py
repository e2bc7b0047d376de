"""Composable ``DataFrame -> DataFrame`` operators over the revenue panel."""
