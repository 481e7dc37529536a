"""Column expressions. All use Spark built-in functions and work with ANSI mode on or off."""
