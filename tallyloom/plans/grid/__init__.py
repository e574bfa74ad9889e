"""Graph analysis of the power grid."""
