"""Read-only analyses of pay, roles and districts."""
