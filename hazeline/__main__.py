from hazeline.cli import main

main()
