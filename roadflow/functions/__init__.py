"""Column-level expressions. Every function here returns a ``Column`` built
from Spark built-ins, so Catalyst sees through it and whole-stage codegen
keeps it on the JVM."""
