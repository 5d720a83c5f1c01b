from fairlake.cli import main

main()
