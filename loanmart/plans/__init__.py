"""Plans: the layers and jobs of a daily loan-portfolio run."""
